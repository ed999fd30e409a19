-- Corrected permits with the first lookup that places them: a parcel record of positive area, an address point
-- with the same full address, or an address point carrying the permit's geocode.
SELECT o.source, o.year, o.permit_number, o.geocode, o.address, o.dwellings,
       CASE WHEN g.parcelid IS NOT NULL THEN 'geocode'
            WHEN a.fulladdress IS NOT NULL THEN 'fulladdr'
            WHEN ap.parcelid IS NOT NULL THEN 'a.parcelid' END AS notes
FROM overridden o
LEFT JOIN (SELECT DISTINCT parcelid FROM parcel_acres WHERE acres > 0) g ON o.geocode = g.parcelid
LEFT JOIN (SELECT DISTINCT fulladdress FROM address_points) a ON o.address = a.fulladdress
LEFT JOIN (SELECT DISTINCT parcelid FROM address_points WHERE parcelid IS NOT NULL) ap ON o.geocode = ap.parcelid
