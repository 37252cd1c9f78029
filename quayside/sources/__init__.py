"""Landing-folder sources and the layered warehouse catalog."""
