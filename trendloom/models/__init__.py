"""Models that train on the earlier part of the archive and score the rest."""
