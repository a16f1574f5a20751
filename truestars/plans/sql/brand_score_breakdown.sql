-- uses: confidence_breakdown, clean_meta
SELECT product_store, term, avg(if(term LIKE '%penalty', 0 - amount, amount)) AS avg_contribution,
       count(*) FILTER (amount <> 0) AS products_affected
FROM confidence_breakdown UNPIVOT (amount FOR term IN (
    base, helpful_bonus, verified_bonus, diversity_reward, verified_reward, longevity_reward,
    low_volume_penalty, repeat_penalty, burst_penalty, outlier_penalty))
JOIN clean_meta USING (parent_asin)
GROUP BY product_store, term
