-- uses: apply_supplier_changes
SELECT * FROM apply_supplier_changes
