unnest([0, 1, 2, 3, 4]::BIGINT[]) AS kpi_order,
unnest(['Total users', 'New users', 'Ecommerce purchases', 'ECVR', 'Purchase revenue']) AS kpi,
unnest([total_users, new_users, purchases, ecvr, revenue]::DOUBLE[]) AS value
