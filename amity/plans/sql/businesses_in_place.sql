-- Business rows whose address contains 'Pittsburgh' (case-sensitive).
SELECT business_id, full_address, categories_raw FROM businesses WHERE contains(full_address, 'Pittsburgh')
