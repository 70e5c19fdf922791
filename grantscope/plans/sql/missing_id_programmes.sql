SELECT DISTINCT programme FROM active WHERE part_id IS NULL
