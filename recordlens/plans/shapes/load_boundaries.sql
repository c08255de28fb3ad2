-- The status of each GeoJSON line and, if that is ok, the size and extent of its geometry.
WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text ELSE 'null' END AS feature,
           (feature -> '$.geometry.coordinates')::VARCHAR AS coordinates,
           CASE feature ->> '$.geometry.type'
               WHEN 'Polygon' THEN '[' || coordinates || ']'
               WHEN 'MultiPolygon' THEN coordinates END AS nested
    FROM boundary_lines
),
shapes AS (
    SELECT line_id, feature,
           CASE WHEN regexp_full_match(
                    nested, '\[(\[(\[(\[[-+0-9.eE]+,[-+0-9.eE]+\],?)+\],?)+\],?)+\]')
                THEN try_cast(nested AS DOUBLE[][][][]) END AS shape
    FROM documents
),
judged AS (
    SELECT line_id, feature,
           CASE WHEN json_type(feature) <> 'OBJECT' THEN 'bad_json'
                WHEN json_type(feature, '$.properties.TOWN') IS DISTINCT FROM 'VARCHAR'
                    THEN 'no_name'
                WHEN shape IS NULL THEN 'bad_geometry'
                WHEN list_bool_or([len(r) < 4 OR r[1] <> r[-1] FOR r IN flatten(shape)])
                    THEN 'bad_ring'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN shape END AS accepted,
           [p[1] FOR p IN flatten(flatten(accepted))] AS xs,
           [p[2] FOR p IN flatten(flatten(accepted))] AS ys
    FROM shapes
)
SELECT line_id, status, CASE WHEN status = 'ok' THEN feature ->> '$.properties.TOWN' END AS town,
       len(accepted)::INT AS polygons, len(flatten(accepted))::INT AS rings, len(xs)::INT AS points,
       list_min(xs) AS min_x, list_min(ys) AS min_y, list_max(xs) AS max_x, list_max(ys) AS max_y
FROM judged
