WITH brands AS (
    SELECT brand, sum(COLUMNS(['total_returns', 'defective_returns']))::BIGINT FROM ${return_analysis} GROUP BY brand
)
SELECT *, defective_rate: 100 * defective_returns / total_returns,
    overall_defective_rate: 100 * sum(defective_returns) OVER () / sum(total_returns) OVER (),
    gap_points: defective_rate - overall_defective_rate
FROM brands
