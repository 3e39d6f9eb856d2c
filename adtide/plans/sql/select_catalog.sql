-- Every ads row reduced to id, name, status and the call to action's click-through URL.
SELECT id, name, status,
       CASE WHEN call_to_action IS NULL THEN NULL
            ELSE {'clickthrough_url': call_to_action.clickthrough_url} END AS call_to_action
FROM ads
