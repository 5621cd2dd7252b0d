"""Writers for lake tables, raw landing zones, versioned tables, warehouses and the audit log.

Each table is assumed to have one writer at a time.
"""
