-- uses: scored_listings
SELECT main_category,
       row_number() OVER (PARTITION BY main_category
           ORDER BY round(reliability_score, 9) DESC, review_count DESC, parent_asin) AS reliability_rank,
       parent_asin, product_title, review_count, avg_rating, reliability_score,
       CASE WHEN avg_rating IS NOT NULL THEN rank() OVER (PARTITION BY main_category
           ORDER BY round(avg_rating, 9) DESC NULLS LAST) END AS rating_rank
FROM scored_listings
QUALIFY reliability_rank <= 10
