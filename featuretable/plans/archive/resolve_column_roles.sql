WITH RECURSIVE roles(kinds, step, role, patterns) AS (
    VALUES
        (NULL, 1, 'key',
            ['^cms_certification_number$', '^provider_number$', '^facility_ccn$', '^cms_ccn$', '^ccn$', 'ccn']),
        (['penalties'], 2, 'date', ['date', 'effective', 'from', 'start', 'issued']),
        (['penalties'], 3, 'amount', ['fine', 'amount', 'penalty', 'cmp']),
        (['penalties'], 4, 'denial', ['denial']),
        (['citations'], 2, 'severity', ['scope.*severity|severity.*scope', '^[a-z_]*severity[a-z_]*$']),
        (['citations'], 3, 'date', ['date', 'survey', 'visit']),
        (['vbp'], 2, 'multiplier', ['multiplier', 'incentive']),
        (['claims', 'mds'], 2, 'measure_id', ['^measure_id$', 'measure.*id|id.*measure']),
        (['claims', 'mds'], 3, 'value', ['^value$', '^rate$', '^score$', '^pct$', '^percent$', '^measure_value$']),
        (['claims', 'mds'], 4, 'period_start', ['start.*date|date.*start', 'period_start$']),
        (['claims', 'mds'], 5, 'period_end', ['end.*date|date.*end', 'period_end$', 'period.*date|date.*period'])
),
candidates AS (
    SELECT
        file_id,
        step,
        role,
        list(column_name ORDER BY priority, column_no) FILTER (priority IS NOT NULL) AS ranked
    FROM (
        SELECT *, list_position([regexp_matches(column_name, p) FOR p IN patterns], true) AS priority
        FROM {usable_columns} JOIN roles ON kinds IS NULL OR list_contains(kinds, kind)
    )
    GROUP BY ALL
),
chosen(file_id, step, role, column_name, taken) AS (
    SELECT file_id, step, role, ranked[1], [ranked[1]] FROM candidates WHERE step = 1
    UNION ALL
    SELECT file_id, step, role, free[1], list_append(taken, free[1])
    FROM (
        SELECT candidates.*, taken, [n FOR n IN ranked IF NOT list_contains(taken, n)] AS free
        FROM chosen JOIN candidates ON candidates.file_id = chosen.file_id AND candidates.step = chosen.step + 1
    )
)
SELECT file_id, role, column_name FROM chosen
