-- uses: product_scores
SELECT parent_asin, review_count, avg_rating, unique_users, helpful_votes, confidence_score,
       reliability_score
FROM product_scores
