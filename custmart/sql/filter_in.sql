SELECT * FROM insurance_policies
WHERE status IN ('ACTIVE', 'PENDING', 'INCONSISTENT') AND product_code IN ('1', '2', '3', '4', '5')
