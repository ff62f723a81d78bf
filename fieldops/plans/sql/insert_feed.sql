-- One event per link row, payload as JSON with every column.
SELECT 'new_magic_link_row' AS channel, uuid AS link_uuid,
       to_json({'uuid': uuid, 'user_email': user_email, 'token': token,
                'expires_at': strftime(timezone('UTC', expires_at), '%Y-%m-%dT%H:%M:%S.%fZ'),
                'consumed': consumed, 'purpose': purpose, 'is_sent': is_sent, 'send_to': send_to})::VARCHAR AS payload
FROM magic_link
