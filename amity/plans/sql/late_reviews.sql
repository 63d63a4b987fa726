-- Review rows loaded more than 24 hours after they were written.
SELECT review_id, business_id, created_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0 AS delay_hours
FROM reviews WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000
