WITH numbers AS (
    SELECT ccn, coalesce(region_name, 'Unknown') AS region_name, feature, observed
    FROM {roster_numbers} LEFT JOIN state_codes USING (state)
),
training AS (
    SELECT
        held_out.region_name, feature, observed,
        median(observed) OVER (PARTITION BY held_out.region_name, feature) AS fill
    FROM (SELECT DISTINCT region_name FROM numbers) held_out JOIN numbers ON numbers.region_name <> held_out.region_name
),
learned AS (
    SELECT region_name, feature, fill, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM (SELECT *, coalesce(observed, fill) AS x FROM training)
    GROUP BY ALL
),
scaled AS (
    SELECT ccn, region_name, feature, (coalesce(observed, fill) - centre) / spread AS value
    FROM numbers LEFT JOIN learned USING (region_name, feature)
)
PIVOT scaled ON feature IN (
    'number_of_certified_beds', 'average_number_of_residents_per_day',
    'staffing_rating', 'rn_staffing_rating', 'qm_rating'
) USING max(value) GROUP BY ccn, region_name
