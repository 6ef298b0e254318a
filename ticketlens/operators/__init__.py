"""DataFrame -> DataFrame operators over ticket tables."""
