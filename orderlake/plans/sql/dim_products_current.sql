-- uses: newest_products
SELECT * FROM newest_products
