WITH level_counts AS (
    SELECT name, level, count(*) AS uses
    FROM {facilities} UNPIVOT (
        level FOR name IN (
            state, ownership_type, chain_owner, in_hospital, sprinkler_status, resident_and_family_councils,
            city, county, zip
        )
    )
    GROUP BY ALL
),
modes AS (
    SELECT map_from_entries(list((name, level))) AS commonest
    FROM (SELECT name, first(level ORDER BY uses DESC, level) AS level FROM level_counts GROUP BY name)
)
SELECT
    ccn,
    coalesce(state, commonest['state']) AS state,
    coalesce(COLUMNS('number_of|rating'), median(COLUMNS('number_of|rating')) OVER ()),
    coalesce(ownership_type, commonest['ownership_type']) AS ownership_type,
    coalesce(chain_owner, commonest['chain_owner']) AS chain_owner,
    coalesce(in_hospital, commonest['in_hospital']) AS in_hospital,
    coalesce(sprinkler_status, commonest['sprinkler_status']) AS sprinkler_status,
    coalesce(resident_and_family_councils, commonest['resident_and_family_councils']) AS resident_and_family_councils,
    coalesce(city, commonest['city']) AS city,
    coalesce(county, commonest['county']) AS county,
    coalesce(zip, commonest['zip']) AS zip
FROM {facilities}, modes
