SELECT lpi_key, uprn, sao, pao, base_address
FROM addresses_with_text
