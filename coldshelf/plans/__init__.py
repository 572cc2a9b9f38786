"""Side-effect-free planning of the action an archive or restore run would take for each slice."""
