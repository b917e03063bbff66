"""DataFrame operators of the layered pipeline: cleansing, quality, upsert, marts and audits."""
