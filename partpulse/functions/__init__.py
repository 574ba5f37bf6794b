"""Row-level expressions: name validation, UTC dates, array arithmetic and exact statistics."""
