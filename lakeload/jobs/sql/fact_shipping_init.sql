SELECT CAST(s.shipping_id AS VARCHAR) AS shipping_id, s.order_id,
       substr(upper(substr(trim(coalesce(s.courier_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
              || lower(substr(trim(coalesce(s.courier_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)), 1, 15)
           AS courier_name,
       substr(s.tracking_number, 1, 15) AS tracking_number, CAST(s.shipping_cost AS DOUBLE) AS shipping_cost,
       substr(upper(substr(trim(coalesce(s.shipping_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
              || lower(substr(trim(coalesce(s.shipping_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)), 1, 15)
           AS shipping_status,
       o.updated_at, TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system,
       md5(CAST(s.shipping_id AS VARCHAR) || '|' || coalesce(CAST(o.updated_at AS VARCHAR), '')) AS scd_id,
       o.updated_at AS version_updated_at, o.updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM shipping s LEFT JOIN shop_orders o ON s.order_id = o.order_id
