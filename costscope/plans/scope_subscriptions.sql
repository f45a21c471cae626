-- All subscriptions with their VM counts (no id or list given).
SELECT s.subscription_id, s.name, count(v.resource_id) AS vm_count
FROM subscriptions s LEFT JOIN azure_vms v ON lower(v.subscription_id) = lower(s.subscription_id)
GROUP BY s.subscription_id, s.name
