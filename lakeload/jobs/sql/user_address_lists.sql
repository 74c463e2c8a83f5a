SELECT u.user_id,
       coalesce((SELECT list(DISTINCT a.address_id ORDER BY a.address_id) FROM user_addresses a WHERE a.user_id = u.user_id),
                []::BIGINT[]) AS address_ids
FROM shop_users u
