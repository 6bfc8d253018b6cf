-- uses: fact_orders
SELECT * FROM fact_orders
