SELECT ['not_null', 'airline_format', 'airport_format', 'ranges', 'dep_delay', 'arr_delay',
    'cancellation_code', 'status_nulls'] AS rule_names
