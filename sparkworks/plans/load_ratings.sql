-- Valid ratings: present, between 1 and 5, exact repeated rows once.
SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
