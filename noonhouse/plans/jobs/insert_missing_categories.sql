-- The given categories and the ones that jobs ask for.
SELECT category_name, category_class, category_type, false AS inserted FROM job_categories
UNION ALL
SELECT DISTINCT category_name, 1, 1, true FROM job_definitions j
WHERE category_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM job_categories c WHERE c.category_name = j.category_name AND category_class = 1)
