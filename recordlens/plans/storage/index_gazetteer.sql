SELECT address_key, lon, lat FROM known_positions
