SELECT * FROM prod_products
