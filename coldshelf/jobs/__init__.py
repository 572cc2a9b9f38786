"""Jobs that modify hot tables, the catalog or the store. Each can be interrupted at any point and resumed."""
