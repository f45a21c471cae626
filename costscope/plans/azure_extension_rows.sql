-- One row per extension list element of each VM.
SELECT resource_id, CAST(pos - 1 AS INTEGER) AS pos, os_type, e.name AS name,
       e.provisioning_state AS provisioning_state, CAST(length(e.public_settings) AS INTEGER) AS settings_length
FROM (SELECT resource_id, os_type, unnest(extensions) AS e,
             generate_subscripts(extensions, 1) AS pos FROM azure_vms)
