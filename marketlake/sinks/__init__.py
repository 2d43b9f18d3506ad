"""Writers: whole tables, partition upserts and one-file-per-row exports."""
