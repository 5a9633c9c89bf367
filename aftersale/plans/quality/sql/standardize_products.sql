SELECT product_id, product_name, raw_category: category,
    category: array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trim(category, ' '), ' ')], ' '),
    is_non_returnable: is_returnable IS FALSE
FROM ${silver_products}
