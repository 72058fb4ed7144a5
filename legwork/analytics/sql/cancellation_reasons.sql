WITH legs AS {{cleaned_legs}},
origins AS (SELECT origin, count(*) AS flown, count(*) FILTER (cancelled) AS dropped FROM legs
    GROUP BY ALL)
SELECT origin, cancellation_code AS reason, count(*) AS cancelled_legs,
    count(*) / dropped AS reason_share, count(*) / flown AS cancellation_rate
FROM legs JOIN origins USING (origin) WHERE cancelled GROUP BY origin, reason, dropped, flown
