"""The raw (bronze), clean (silver) and report (gold) layers that landed files pass through."""
