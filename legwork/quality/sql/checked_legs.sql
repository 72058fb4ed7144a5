-- Delivered legs with the rules they break, and whether one of those is more than a warning.
SELECT *,
    [check_.rule FOR check_ IN checks IF check_.bad] AS rules_broken,
    len([rule FOR rule IN rules_broken IF rule <> 'status_nulls']) > 0 AS failing
FROM {{column_faults}}
