SELECT * FROM system_suppliers
