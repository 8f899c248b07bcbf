"""The provider roster, which lists the facilities and their attributes."""
