"""Lottery draws: HTML extraction, backfill crawling, audits and exports."""
