-- Constructors as loaded from their last drop.
SELECT DISTINCT constructorId AS constructor_id, name
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
