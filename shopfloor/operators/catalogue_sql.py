"""Reference SQL for the catalogue queries, over a view named ``products``."""

DIMENSION_OUTLIERS_SQL = """
SELECT * FROM products
WHERE length < 0 OR length > 10000 OR width < 0 OR width > 500
"""

SPLIT_PRODUCT_NUMBER_SQL = """
SELECT *, string_split(product_number, '_')[1] AS storeid,
       string_split(product_number, '_')[2] AS productid
FROM products
"""

EXTRACT_YEAR_SQL = """
SELECT *, CASE WHEN product_name IS NULL THEN NULL
               WHEN regexp_matches(product_name, '^[0-9]{4}') THEN substr(product_name, 1, 4)
               ELSE '' END AS year
FROM products
"""

SIZE_BUCKETS_SQL = """
SELECT *, CASE WHEN length < 1000 THEN 'Small'
               WHEN length BETWEEN 1000 AND 2000 THEN 'Medium'
               WHEN length BETWEEN 2000 AND 3000 THEN 'Large'
               ELSE 'Extra Large' END AS product_size
FROM products
"""

NTH_LONGEST_SQL = """
SELECT product_number, product_name, product_category, length, width, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, RANK() OVER (PARTITION BY product_category ORDER BY length DESC NULLS LAST) AS rk
      FROM products)
WHERE rk = 2
"""

CATALOGUE_CLEANING_SQL = """
SELECT *, string_split(product_number, '_')[1] AS storeid,
       string_split(product_number, '_')[2] AS productid,
       CASE WHEN product_name IS NULL THEN NULL
            WHEN regexp_matches(product_name, '^[0-9]{4}') THEN substr(product_name, 1, 4)
            ELSE '' END AS year,
       CASE WHEN length < 1000 THEN 'Small'
            WHEN length BETWEEN 1000 AND 2000 THEN 'Medium'
            WHEN length BETWEEN 2000 AND 3000 THEN 'Large'
            ELSE 'Extra Large' END AS product_size
FROM products
"""

SIZE_PIVOT_SQL = f"""
SELECT product_category,
       CAST(NULLIF(COUNT(*) FILTER (WHERE product_size = 'Small'), 0) AS BIGINT) AS "Small",
       CAST(NULLIF(COUNT(*) FILTER (WHERE product_size = 'Medium'), 0) AS BIGINT) AS "Medium",
       CAST(NULLIF(COUNT(*) FILTER (WHERE product_size = 'Large'), 0) AS BIGINT) AS "Large",
       CAST(NULLIF(COUNT(*) FILTER (WHERE product_size = 'Extra Large'), 0) AS BIGINT) AS "Extra Large"
FROM ({SIZE_BUCKETS_SQL}) GROUP BY product_category
"""
