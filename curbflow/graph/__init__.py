"""Zone graph model and algorithms, with zones as vertices and trips as edges."""
