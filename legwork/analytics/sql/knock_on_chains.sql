WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *, coalesce(
        dep_delay_minutes > 15 AND lag(dest) OVER path = origin AND lag(arr_delay_minutes)
            OVER path > 15,
        false
    ) AS inherited
    FROM {{aircraft_legs}} WINDOW path AS (PARTITION BY tail_number ORDER BY turn)
), chains AS (
    SELECT tail_number, turn AS head, turn, 0::BIGINT AS delay FROM legs WHERE NOT inherited
    UNION ALL
    SELECT legs.tail_number, head, legs.turn, dep_delay_minutes
    FROM chains JOIN legs ON legs.tail_number = chains.tail_number AND legs.turn = chains.turn + 1
    WHERE inherited
)
SELECT legs.tail_number, scheduled_dep, origin, dest, arr_delay_minutes AS first_arr_delay,
    count(*) - 1 AS followers, sum(delay)::BIGINT AS knock_on_minutes
FROM chains JOIN legs ON legs.tail_number = chains.tail_number AND legs.turn = head
GROUP BY ALL HAVING count(*) > 1
