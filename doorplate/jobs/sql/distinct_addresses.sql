SELECT DISTINCT * EXCLUDE (lpi_key, language, level)
FROM address_base
WHERE base_address <> ''
