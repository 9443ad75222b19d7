-- English category, mass in kg and volume in litres of every product.
SELECT p.product_id, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       t.product_category_name_english AS category,
       p.product_weight_g / 1000.0 AS product_mass_kg,
       p.product_length_cm * p.product_height_cm * p.product_width_cm / 1000.0 AS volume_litres
FROM products p
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
