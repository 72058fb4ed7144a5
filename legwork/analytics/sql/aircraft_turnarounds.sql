WITH legs AS {{aircraft_legs}}
SELECT leg.tail_number, leg.scheduled_dep, leg.origin, leg.dest,
    inbound.dest AS previous_dest, inbound.dest = leg.origin AS connected,
    if(connected, trunc(epoch(leg.scheduled_dep - inbound.scheduled_arr) / 60), NULL)::BIGINT
        AS planned_minutes,
    if(connected, trunc(epoch(leg.dep_time - inbound.arr_time) / 60), NULL)::BIGINT
        AS actual_minutes
FROM legs leg JOIN legs inbound ON inbound.tail_number = leg.tail_number
    AND inbound.turn = leg.turn - 1
