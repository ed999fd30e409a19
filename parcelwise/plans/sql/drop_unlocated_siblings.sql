-- Placed rows, and unplaced rows of permits with no placed row at all; repeats stay.
SELECT l.source, l.year, l.permit_number, l.geocode, l.notes
FROM located_notes l
WHERE l.notes IS NOT NULL
   OR NOT EXISTS (
        SELECT 1 FROM located_notes k
        WHERE k.notes IS NOT NULL AND k.source = l.source AND k.year = l.year AND k.permit_number = l.permit_number
   )
