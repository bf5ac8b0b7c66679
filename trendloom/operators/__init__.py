"""Building blocks that know nothing of videos and stay spread out when one key is hot."""
