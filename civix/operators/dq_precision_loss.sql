-- Values changed by whole-pound rounding and the net and absolute change, per money column.
WITH v AS (
    SELECT 'debt' AS column_name, debt AS x FROM arrears
    UNION ALL SELECT 'credit', credit FROM arrears
    UNION ALL SELECT 'pending', pending FROM arrears
)
SELECT column_name,
       count(x)::BIGINT AS n_values,
       count(*) FILTER (WHERE x IS NOT NULL AND CAST(x AS DECIMAL(18, 0)) <> x)::BIGINT AS n_changed,
       CAST(coalesce(sum(CAST(x AS DECIMAL(18, 0)) - x), 0) AS DECIMAL(18, 2)) AS net_change,
       CAST(coalesce(sum(abs(CAST(x AS DECIMAL(18, 0)) - x)), 0) AS DECIMAL(18, 2)) AS abs_change
FROM v GROUP BY column_name
