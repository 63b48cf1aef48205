"""Readers and writers: warehouse tables, landed payloads, the raw lake and the ledger."""
