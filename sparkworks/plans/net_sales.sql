-- Every patron row with sales minus discount.
SELECT patron_id, name, sales, discount, state, sales - discount AS net_sales FROM patrons
