SELECT {{measures}} FROM ({{activity}})
