"""The point-of-sale delivery feed: streamed upserts, rollups and batch views of deliveries."""
