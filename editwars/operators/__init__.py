"""``DataFrame -> DataFrame`` transformations, composed by ``editwars.plans``."""
