{{fact_sessions}}
