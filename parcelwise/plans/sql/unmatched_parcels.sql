-- Corrected permit rows whose geocode is no parcel id.
SELECT source, year, permit_number, geocode, address
FROM overridden
WHERE geocode IS NULL OR geocode NOT IN (SELECT parcelid FROM tax_parcels WHERE parcelid IS NOT NULL)
