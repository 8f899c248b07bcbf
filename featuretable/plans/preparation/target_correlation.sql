WITH features AS (
    SELECT
        feature,
        CASE WHEN min(value) < max(value) AND min(rating) < max(rating) THEN corr(value, rating) END AS correlation
    FROM {model_matrix}
    LEFT JOIN (SELECT ccn, value AS rating FROM {model_matrix} WHERE feature = 'overall_rating') USING (ccn)
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature))::INT AS position FROM features
