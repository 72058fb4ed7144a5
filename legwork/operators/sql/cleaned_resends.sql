WITH flight_legs AS (FROM resent_legs) FROM {{cleaned_legs}}
