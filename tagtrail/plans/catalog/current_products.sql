-- uses: maintain_product_table
SELECT * EXCLUDE (is_deleted) FROM maintain_product_table WHERE NOT is_deleted
