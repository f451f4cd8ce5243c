from flowlantern.cli import main

main()
