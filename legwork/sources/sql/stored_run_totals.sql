WITH stored AS {{stored_run}} FROM {{control_totals}}
