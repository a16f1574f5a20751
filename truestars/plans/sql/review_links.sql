SELECT DISTINCT user_id, parent_asin FROM reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
