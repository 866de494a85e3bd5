SELECT * FROM location_replies WHERE status IS NULL OR status NOT IN (200, 403)
