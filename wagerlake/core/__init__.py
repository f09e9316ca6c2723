"""Building blocks for working at scale, which know nothing about betting."""
