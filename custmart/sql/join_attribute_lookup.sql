SELECT p.policy_id, a.answer AS holder_tax_id, p.product_code, p.status
FROM policy_answers a JOIN insurance_policies p ON a.policy_id = p.policy_id
WHERE a.field_code = 'holder.tax_id'
